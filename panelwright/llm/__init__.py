"""Operators that turn a raw text corpus into training data for language models.

======================  =========================================================================
Module                  Use it to
======================  =========================================================================
``url_filter``          check each capture against the block and allow lists active at crawl time
``language_id``         label words and documents with their language
``simhash``             cluster near-duplicate documents and keep one per cluster
``suffix_dedup``        remove every occurrence of long repeated byte strings
``substring_dedup``     remove repeated word sequences from all but the first matching document
``decontamination``     find and remove passages that overlap with benchmark items
``bm25``                index the corpus and run exact BM25 search
``mixing``              sample the sources to match target mixture weights
``token_counts``        count tokens by field or section
``token_files``         write token ids as compressed files and read them back
======================  =========================================================================

Documents are rows with ``doc_id`` and ``text`` columns. Every row counts as a document, even if its
id is null or duplicated. Reporting operators return one row per input row and ignore the other
columns. Filtering operators pass the other columns through unchanged, regardless of their names.
:mod:`jobs` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
