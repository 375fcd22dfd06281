"""Readers and writers: warehouse tables, document exports, customer extracts, run commits."""
