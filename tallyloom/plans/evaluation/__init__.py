"""Image classifier evaluation: prediction metrics, dataset manifests and training histories."""
