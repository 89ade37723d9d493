"""Preparation of text corpora for language-model training: cleaning, scanning, mixing and search."""
