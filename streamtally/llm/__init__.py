"""Preparation of language-model training data: documents, web pages, chats and embeddings."""
