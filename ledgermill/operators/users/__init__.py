"""User analytics: activity, cohorts and volume concentration. A user is identified by sender address."""
