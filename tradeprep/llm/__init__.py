"""Text preprocessing for LLM training: filtering, deduplication, search, mixing and encoding.

Nothing outside this subpackage imports it. ``queries`` applies each operator to a directory of tables.
"""
