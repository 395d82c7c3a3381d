CREATE TABLE accounts USING parquet AS SELECT * FROM learners;
CREATE TABLE grades USING parquet AS SELECT * FROM gradebook WHERE false;

ALTER TABLE grades ADD CONSTRAINT missing NOT NULL (learner_id, exercise_id);
ALTER TABLE grades ADD CONSTRAINT out_of_range CHECK (points BETWEEN 0 AND 100);
ALTER TABLE grades ADD CONSTRAINT duplicated UNIQUE (learner_id, exercise_id);
ALTER TABLE grades ADD CONSTRAINT orphaned
    FOREIGN KEY (learner_id) REFERENCES accounts (learner_id);
