"""Writing tables, exports and external databases."""
