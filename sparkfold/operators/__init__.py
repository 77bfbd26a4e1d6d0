"""DataFrame operators: text, sets, relational queries, posts, vectors, models,
signals, spectra, images and detections."""
