"""Operators that prepare a text corpus for language model training. The rest of the library doesn't depend on them.

====================  ===========================================================================================
``language_id``       Language identification by word lookup, with n-gram backoff for unknown words.
``quality``           Calibrated quality scores from kernel ridge regression on document statistics.
``jaccard_join``      Exact near-duplicate search on word shingles, using adaptive prefix filtering.
``embedding_dedup``   Near-duplicate search by cosine similarity, comparing tiles along principal axes.
``substring_dedup``   Exact removal of duplicate substrings, using super-k-mer buckets.
``spelling``          Maps words one edit apart to their common forms, using Gram matrices of letter counts.
``vector_codes``      Product quantization, with nearest codebook entries found by intersecting bitmasks.
``hamming_search``    Exact nearest-neighbor search on binary codes by incremental multi-index hashing.
``secret_scan``       Credential detection and redaction; weak matches are reported only near their counterparts.
``chat``              Drops superseded snapshots of logged conversations and renders the rest with loss spans.
``bpe``               Byte-pair encoding and decoding on rank arrays.
``packing``           Packs token pieces into training sequences by best-two-fit bin packing.
``sharding``          Balances shards by byte size using Karmarkar-Karp differencing.
====================  ===========================================================================================

``queries`` applies them to the tables in a directory, and ``corpus_pipeline.py`` chains five of them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy, pandas, Arrow and tokenizers, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
