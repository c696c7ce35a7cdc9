"""Relational building blocks that Spark lacks as single operators."""
