"""Preparing training text for language models: filters, duplicate search,
tokenisation and formatting over tables of documents."""
