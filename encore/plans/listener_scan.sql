-- Every stored listener document: key, email and top tracks as stored.
SELECT listener_id, email, top_tracks FROM listener_docs
