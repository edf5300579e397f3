"""Readers for the catalog documents and the warehouse tables the jobs consume."""
