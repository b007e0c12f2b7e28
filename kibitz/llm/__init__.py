"""Preparing text corpora for training language models.

Each module holds one operation on a whole corpus: mixing sources, near-duplicate
search over texts and embeddings, removal of repeated passages, toxicity and quality
scores, token counts, token files, chat formatting and SentencePiece encoding.
``kibitz.llm.jobs`` applies them to a folder of tables.
"""
