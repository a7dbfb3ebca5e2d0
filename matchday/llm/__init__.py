"""Operations on text corpora for language-model training data.

Each module holds one operation with its own DataFrame interface; ``jobs`` applies them
to a folder of input tables. Nothing else in the library imports this subpackage.
"""
