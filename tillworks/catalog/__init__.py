"""The product catalog: price distributions, barcodes, duplicate listings and CSV exchange."""
