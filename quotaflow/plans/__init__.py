"""The business jobs, each a composition of DataFrame operators."""
