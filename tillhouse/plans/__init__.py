"""Multi-table jobs: full rebuilds, their summaries, and report publishing."""
