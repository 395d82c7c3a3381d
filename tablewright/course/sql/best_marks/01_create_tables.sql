CREATE TABLE IF NOT EXISTS accounts (
    learner_id BIGINT PRIMARY KEY,
    mentor_id BIGINT REFERENCES accounts ON DELETE SET NULL,
    is_active BOOLEAN
);

CREATE TABLE IF NOT EXISTS best_marks (
    learner_id BIGINT REFERENCES accounts ON DELETE CASCADE,
    exercise_id BIGINT,
    points INT NOT NULL,
    is_final BOOLEAN,
    PRIMARY KEY (learner_id, exercise_id)
);
