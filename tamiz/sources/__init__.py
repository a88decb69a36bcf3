"""Readers for landed tables, data dictionaries, previous inventories, text files and live databases."""
