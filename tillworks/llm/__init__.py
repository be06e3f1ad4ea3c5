"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- a null ``doc_id`` is preserved and sorts last, and ties on id are broken by the hash of the text;
- rows with the same id and text are treated as one document, and each receives that document's result;
- other columns pass through unchanged, except that an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.
"""
