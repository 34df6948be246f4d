"""Preparation of text corpora, embeddings and chats for model training."""
