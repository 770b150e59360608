"""Models trained on headings: match scoring, embeddings, recommendations, clustering and topic modelling."""
