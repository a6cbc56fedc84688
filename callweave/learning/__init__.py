"""Models trained on the contact network: risk, calibration, link prediction, segmentation and embeddings."""
