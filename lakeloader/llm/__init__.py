"""Jobs that prepare a text corpus for training language models.

Each module holds one operator over a table of documents; ``queries`` has
the ready-made jobs over a data folder.
"""
