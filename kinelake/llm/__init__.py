"""Prepare text corpora for training language models: archive, clean, deduplicate and pack them.

Operators take DataFrames and read only the columns they specify, so extra columns can have any
name. Rows with a null id are ignored, null text is treated as empty, and empty input produces
empty output. Each operator documents how it handles short texts, ties and duplicate rows.
"""
