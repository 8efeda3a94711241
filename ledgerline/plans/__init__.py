"""The jobs: each is a composition of DataFrame operators."""
