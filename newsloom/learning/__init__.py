"""Machine learning: entity recognition, title classification, similarity, clustering, rule terms."""
