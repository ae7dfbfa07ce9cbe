"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface and, at its
end, the job that applies it to a whole table of a data folder.

* ``html_extraction`` -- main text of web pages by text-to-tag ratios
* ``pieces``          -- sampled SentencePiece segmentation and its decoding
* ``chat_format``     -- any conversation layout to one escaped chat template
* ``near_dedup``      -- near-duplicate groups from min-max hashing
* ``quality``         -- quality scores from hashed word n-grams
* ``license_scan``    -- license wording found by diagonal voting
* ``warc``            -- web archives written and read back
* ``sharding``        -- rendezvous hashing of records over weighted shards
* ``exact_dedup``     -- equal texts found through chunk recipes
* ``decontamination`` -- benchmark passages found by SimHash windows
* ``vector_codes``    -- vectors as short codes from codebooks fitted by ball k-means
* ``spelling``        -- spelling variants of words, one edit apart
* ``mixing``          -- documents mixed so that sources meet target shares
"""
