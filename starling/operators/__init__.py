"""DataFrame-to-DataFrame transforms over posts and the landing area."""
