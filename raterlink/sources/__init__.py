"""Readers for ratings tables and delivered text files."""
