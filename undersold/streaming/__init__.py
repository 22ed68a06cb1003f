"""Structured Streaming jobs that keep stored tables up to date.

Sales and changes can arrive years late, so no job uses a watermark and late data is never
dropped. Each job stores its checkpoint alongside its tables; restarting it on the same directory
resumes processing without losing or duplicating rows.
"""
