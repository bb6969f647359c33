"""Machine learning models for expenditure classification and donor retention, segmentation and matching."""
