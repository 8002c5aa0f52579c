"""Operators that prepare text for training language models.

Each module holds one operator as a DataFrame-to-DataFrame function with its own parameters:
repeated passages (``suffix_trees``, ``suffix_arrays``), near copies (``near_copies``), repeated
lines (``line_runs``), source mixing (``mixing``), sequence packing (``packing``), URL rules
(``url_rules``), quality rules (``quality``), fingerprints (``merkle``), personal data
(``personal_data``), the turns of conversations (``turn_repair``), language-model
scores (``class_model``) and search (``ranked_search``).
``queries`` applies them to a folder of tables.
"""
