"""Inputs and outputs: landed tables, topic logs, lake tables and archives."""
