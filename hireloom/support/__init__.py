"""Shared cluster utilities: file system access, scratch storage and data skew handling."""
