SELECT feedback_sentiment, feedback, order_count FROM top_app
