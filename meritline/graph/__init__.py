"""Iterative graph algorithms on edge tables, written as joins and aggregations."""
