"""DataFrame-to-DataFrame steps: cleaning, feature stages, learners, metrics,
profiles, latest-per-key and model inspection."""
