"""MLlib training utilities: data splits, feature vectors, classifiers, oversampling and the model store."""
