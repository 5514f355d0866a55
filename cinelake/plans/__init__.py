"""The questions asked of the catalogue, the votes and the dumps, each as a DataFrame plan."""
