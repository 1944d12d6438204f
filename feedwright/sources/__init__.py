"""Readers for definitions, landing files and mainframe files."""
