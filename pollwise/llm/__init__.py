"""Jobs that prepare text and vectors for training language models.

Each module holds one operator with its general interface; ``queries`` applies
them to whole tables. All operators accept null, empty and very long texts,
repeated rows, empty tables and extra columns; each docstring states the result.
"""
