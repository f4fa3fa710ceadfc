SELECT * FROM monthly_chapters
