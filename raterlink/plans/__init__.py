"""Queries and jobs: each composes operators over the tables of one folder."""
