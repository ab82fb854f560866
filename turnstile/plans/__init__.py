"""Database-wide jobs: snapshots, file layout and backlog replay."""
