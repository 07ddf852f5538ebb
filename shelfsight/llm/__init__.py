"""Jobs that prepare text corpora for training language models.

Token counts, near-duplicate groups, web archives with a capture index, language
identification, benchmark decontamination, sequence packing, language-model scores,
toxicity scores, vector search, personal data, quality verdicts, token alignment and
conversation tries. Each module holds one operator that works
on any DataFrame; :mod:`.jobs` applies them with production settings to whole tables.
"""
