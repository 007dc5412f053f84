"""The warehouse models: the staging view, the two marts, and their tests."""
