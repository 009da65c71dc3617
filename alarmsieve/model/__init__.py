"""Trained model components: the tree ensemble, its explanations and the saved model bundle."""
