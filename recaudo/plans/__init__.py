"""The three stage jobs of the receivables analytics and their runner."""
