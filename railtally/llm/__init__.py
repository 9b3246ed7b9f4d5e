"""Operators that turn raw documents into training data: counting, cleaning, deduplication,
filtering, mixing and packing. Each module holds one operator; `jobs` applies them to a folder
of tables."""
