"""Readers with declared schemas, and the writers every job uses."""
