"""Operators that turn a text corpus into training data for language models.

| Module | Description |
|---|---|
| `quality` | scores document quality with a kernel ridge model over text statistics |
| `toxicity` | scores toxicity with a learned lexicon, accounting for misspellings and context |
| `language` | detects the language of web pages from text, markup, URL and host |
| `line_dedup` | incrementally deduplicates lines across documents |
| `span_dedup` | removes duplicate text spans |
| `jaccard` | finds all near-duplicate document pairs and clusters |
| `decontamination` | detects benchmark questions, even with altered names and numbers |
| `bpe` | encodes and decodes byte-level BPE |
| `token_files` | writes and reads compressed token ids |
| `neighbours` | finds the nearest neighbours of embeddings |

`queries` applies each of them to the tables of a data folder. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its third-party dependencies, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
