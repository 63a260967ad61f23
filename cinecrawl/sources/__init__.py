"""Readers and writers for pages, stored catalog tables and seed lists."""
