"""Readers, validators and writers of the CRM exports."""
