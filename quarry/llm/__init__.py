"""Operators that prepare text for training language models.

Each module holds one operator and the job that applies it to a whole table:

* ``near_duplicates``  -- groups of documents that share most of their word shingles.
* ``quality``          -- text statistics, fixed rules and robust outliers per language and source.
* ``line_dedup``       -- lines that repeat an earlier line, exactly or up to one edit.
* ``url_filter``       -- host and path rules, then a weighted vocabulary over page addresses.
* ``token_files``      -- token ids in flat binary files with document offsets.
* ``packing``          -- token sequences of a fixed length filled with as little waste as possible.
* ``bpe``              -- byte-pair encoding and decoding in batched array rounds.
* ``sharding``         -- a uniform shuffle into shards of exact size.
* ``vector_search``    -- exact nearest vectors by inner product.
* ``licences``         -- paragraphs that state a licence.
* ``spelling``         -- words that are one edit away from a far commoner word.
* ``set_join``         -- documents whose n-gram sets overlap, found exactly.
* ``conversation_tree`` -- openings that conversations share, as a tree.

``flat_text``, ``encoding``, ``components`` and ``key_filter`` are shared by them.
"""
