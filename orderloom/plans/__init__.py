"""Runnable jobs: read the warehouse tables from a folder, run, return a DataFrame."""
