"""Readers and writers for register tables, supplier deliveries, exports and persisted state."""
