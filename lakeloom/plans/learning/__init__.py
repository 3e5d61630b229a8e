"""Scoring, segmentation and embeddings."""
