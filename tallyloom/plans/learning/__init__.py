"""Learning platform: usage metrics, learner segments, subject rankings and recommendations."""
