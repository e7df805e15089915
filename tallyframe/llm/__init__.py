"""Preparation of text corpora for training language models: filtering, near-duplicate
removal, fingerprints, chat formatting, tokenising and packing.

Every operator takes a DataFrame and the names of the columns it reads, and returns a
DataFrame. Columns it doesn't read are ignored, so they can have any name.
"""
