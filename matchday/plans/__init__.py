"""Composed jobs: the whole warehouse build and the whole extraction run."""
