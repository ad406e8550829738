"""Operators that turn a raw text corpus into training data for language models.

``language``      detects the language of each text
``quality``       scores text quality against labelled positive and negative examples
``chat``          reconstructs conversations from event logs and renders them with a loss mask
``repeats``       removes duplicate byte substrings that occur earlier in the corpus
``exact_dedup``   groups exact duplicates
``near_dedup``    groups near-duplicates by word shingle similarity
``simhash``       groups texts whose 64-bit fingerprints are within a small Hamming distance
``periodic``      detects and collapses consecutively repeated word sequences
``line_dedup``    removes exact and near-duplicates of earlier lines
``mixing``        samples each source by weight to fill a word budget
``neighbours``    runs a maximum inner product search for each query vector
``negatives``     mines hard negatives from labelled vectors
``tokenizing``    encodes and decodes with a SentencePiece model
``queries``       runs each of these operators on a directory of tables

Documents are rows with ``doc_id`` and ``text`` columns. An operator's output columns overwrite existing columns
of the same name; other input columns never conflict with it. Nothing else in ``rowmend`` imports this package.
"""
