"""Track which records earlier runs processed and which are still pending."""
