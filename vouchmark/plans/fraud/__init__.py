"""Detection of fraud patterns that the audit rules miss because they evaluate one referral at a time."""
