"""Readers and writers: the price service, the raw lake, the history, master CSV files and the warehouse."""
