"""Warehouse reports. Their ``prices`` input is the warehouse table, with one row per deal and snapshot day."""
