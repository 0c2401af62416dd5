"""Readers for raw feed tables, snapshot folders and the fetch job."""
